-- A template: {0} as a number, if it is a finite decimal one.
CASE WHEN regexp_full_match({0}, '[-+.eE\d\s]+') AND isfinite(try_cast({0} AS DOUBLE))
     THEN try_cast({0} AS DOUBLE) END

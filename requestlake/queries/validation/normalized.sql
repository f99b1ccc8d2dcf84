-- A template: {0} normalized. DuckDB's upper() never adds letters, so the sharp s needs help.
upper(replace(
    trim(regexp_replace(coalesce({0}, ''), '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g')), 'ß', 'SS'
))

-- A template: {0} as a time, if it is a real one in the portal's format.
CASE WHEN length({0}) = 23 AND {0} >= '0001'
      AND strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g') = {0}
     THEN try_cast({0} AS TIMESTAMP) END

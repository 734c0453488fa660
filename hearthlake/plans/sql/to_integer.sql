CASE WHEN regexp_full_match($1, '[+-]?(\d+\.?\d*|\.\d+)')
    THEN try_cast(regexp_replace($1, '^([+-]?)(\d*).*', '\10\2') AS BIGINT) END

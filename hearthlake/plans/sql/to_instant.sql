CASE WHEN regexp_full_match($1, '\d{4}(-\d\d){0,2}') THEN try_cast(left($1 || '-01-01', 10) AS TIMESTAMPTZ)
    WHEN regexp_full_match($1, '\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?(:\d\d?(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_cast(regexp_replace($1, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END

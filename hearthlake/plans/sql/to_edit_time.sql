CASE WHEN lower($1) = 'today' THEN source_file_modification_time::DATE
    WHEN lower($1) = 'yesterday' THEN source_file_modification_time::DATE - 1
    WHEN regexp_full_match($1, '[A-Za-z]{3} \d\d, ''\d\d') THEN try_strptime(replace($1, '''', '20'), '%b %d, %Y')
    ELSE coalesce({{plans/to_month $1}}, {{plans/to_instant $1}}) END::TIMESTAMPTZ

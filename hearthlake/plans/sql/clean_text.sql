CASE WHEN lower(trim($1, ' ')) NOT IN ('', 'null', 'none', 'na', 'n/a')
    THEN trim(regexp_replace($1, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') END

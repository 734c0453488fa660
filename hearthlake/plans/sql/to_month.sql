CASE WHEN regexp_full_match($1, '[A-Za-z]{3} ''\d\d') THEN try_strptime(replace($1, '''', '20'), '%b %Y')::DATE END

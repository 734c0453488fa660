list_transform(
    CASE WHEN json_valid($1) AND $1 LIKE '[%' AND $1 NOT SIMILAR TO '.*, ?\]'
        THEN json_extract_string(try_cast($1 AS JSON), '$[*]') WHEN $1 IS NOT NULL THEN [$1] END,
    lambda element: {{plans/clean_text element}})

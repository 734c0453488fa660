SELECT * EXCLUDE ({{plans/secondary_columns}}) FROM ({{plans/current_rows listing_history}})

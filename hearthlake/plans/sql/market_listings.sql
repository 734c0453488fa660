{{plans/rated_rows ({{plans/current_rows listing_history}})}}

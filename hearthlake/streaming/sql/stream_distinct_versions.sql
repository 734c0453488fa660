SELECT DISTINCT listing_id, modified_ts, price FROM listing_history

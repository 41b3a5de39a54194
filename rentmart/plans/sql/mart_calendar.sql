-- uses: night_states
SELECT listing_id, date, available FROM night_states

-- uses: night_states
SELECT * FROM night_states

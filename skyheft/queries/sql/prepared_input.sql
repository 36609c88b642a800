-- uses: prepared_flights
-- The prepared flights as the input of a feature statement.
SELECT * FROM prepared_flights

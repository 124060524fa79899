-- All teams but the general one.
SELECT * FROM teams WHERE team <> 'general'

-- Customer rows whose active flag is set and not 0.
SELECT * FROM customs WHERE active IS NOT NULL AND active <> 0

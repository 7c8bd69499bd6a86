-- The catalogue as stored: goods flagged as on sale, every column.
SELECT * FROM goods WHERE is_sale = 1

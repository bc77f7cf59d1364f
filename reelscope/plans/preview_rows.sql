-- The first ten rows of the hypothesis-3 dataset by url.
SELECT * FROM h3_dataset ORDER BY url LIMIT 10

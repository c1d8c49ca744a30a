-- Published Gold monthly and annual rows, long form.
SELECT * FROM gold

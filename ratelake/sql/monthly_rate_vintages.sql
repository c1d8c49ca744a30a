-- Versions of each monthly rate: the month as merged right after each load that changed it.
SELECT * FROM vintages

-- Sales rows whose normalised date is null, exactly as given.
SELECT * FROM box_office_raw WHERE date_normalized IS NULL

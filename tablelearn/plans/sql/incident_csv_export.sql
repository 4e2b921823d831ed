-- A CSV round trip returns the stored reports unchanged.
SELECT * FROM incidents

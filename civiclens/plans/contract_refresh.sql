WITH {current_contracts}
SELECT * FROM cur

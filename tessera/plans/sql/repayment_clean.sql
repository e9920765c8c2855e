SELECT * FROM rc

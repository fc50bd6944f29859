SELECT * FROM prescriptions

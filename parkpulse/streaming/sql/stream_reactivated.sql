SELECT * FROM $reactivated

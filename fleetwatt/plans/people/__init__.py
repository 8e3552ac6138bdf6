"""Employee data: employment terms, attendance, pay, licences and cases."""

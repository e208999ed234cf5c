"""End-to-end jobs over a folder of tables, and the SQL that tests them."""

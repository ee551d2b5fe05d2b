"""Writers that publish tables to a directory or a SQL database."""

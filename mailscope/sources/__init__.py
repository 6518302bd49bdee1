"""Reading and writing archive tables: raw file listings, the message store
and the SQL views over them."""

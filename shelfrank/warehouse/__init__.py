"""The warehouse: typed staging views over the raw tables, and the marts built from them."""

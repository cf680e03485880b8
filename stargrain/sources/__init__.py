"""Reading and writing: source files, extracts, catalogue tables, JDBC and control tables."""

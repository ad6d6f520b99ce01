"""Reading and writing shop tables: declared schemas and rules, typed reads and streams, CSV."""

"""Reading and writing bar data: tables, API payloads, CSV files and table folders."""

"""Writers: catalog tables, Parquet data sets and JDBC tables."""

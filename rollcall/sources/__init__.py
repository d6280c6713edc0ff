"""Input tables: declared schemas, validated reads, the module catalog and workbooks."""

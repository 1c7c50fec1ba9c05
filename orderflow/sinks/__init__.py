"""Writers: partitioned fact tables, CSV staging files and keyed current-state tables."""

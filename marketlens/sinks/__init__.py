"""Writers: partition replacement with staging, table resets and file exports."""

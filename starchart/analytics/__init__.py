"""Data marts and reports built on the loaded star schema."""

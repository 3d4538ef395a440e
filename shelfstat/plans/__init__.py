"""End-to-end jobs of (spark, data_dir): read the tables, run the operators, save reports."""

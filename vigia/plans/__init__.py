"""Jobs: each function takes a SparkSession and a data folder holding the Parquet
tables (notifications, report_files, run_records, event_log_lines) and returns a
DataFrame. Jobs that publish tables write below ``vigia.session.output_root``."""

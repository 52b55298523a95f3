SELECT * EXCLUDE (source_file) FROM stg_green

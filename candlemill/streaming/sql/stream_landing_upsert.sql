${load_landing_files}

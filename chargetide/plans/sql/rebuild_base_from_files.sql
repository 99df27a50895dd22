-- uses: convert_sessions = read_session_files, current_readings = matrix_readings, analytical_base
SELECT * FROM analytical_base

-- uses: decoded_lines
SELECT line_id, file_name, reason, payload FROM decoded_lines WHERE reason IS NOT NULL

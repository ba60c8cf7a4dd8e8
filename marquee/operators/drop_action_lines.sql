-- Lines that are not bulk action headers.
SELECT source_file, line_no, value FROM bulk_lines WHERE NOT contains(value, '{"index"')

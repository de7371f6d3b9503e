-- uses: file_cells
SELECT file_id, line_no, cell AS batch_id FROM file_cells WHERE problem = 'too_long'

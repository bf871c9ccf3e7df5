SELECT * FROM lifecycle_cells

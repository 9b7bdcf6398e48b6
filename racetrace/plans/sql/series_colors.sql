SELECT * FROM starter_colors

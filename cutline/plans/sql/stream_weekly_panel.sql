SELECT * FROM weekly_panel

SELECT * FROM page_view_signals

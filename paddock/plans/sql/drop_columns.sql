-- The export without its unused columns.
SELECT * EXCLUDE (time_text, race_code, win_odds, popularity, abnormal_code, full_gate, first_prize, post_time, standard_time, race_comment, bracket, blinker, finish_order, owner_name, date_text) FROM race_entries

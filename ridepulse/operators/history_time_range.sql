-- Every stored history row (no bounds given), repeats included.
SELECT seq, time, location_id, location, total_tip FROM tip_history

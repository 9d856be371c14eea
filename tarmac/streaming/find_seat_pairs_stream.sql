-- Searches that arrive one batch after another get the same answers as all at once.
-- Uses: find_seat_pairs
SELECT * FROM find_seat_pairs

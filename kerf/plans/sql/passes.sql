-- Segments in which the head really travelled.
SELECT * FROM ${activity_segments} WHERE vel <> 0

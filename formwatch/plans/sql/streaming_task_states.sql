-- Task attempt states once the whole feed streamed in.
SELECT * FROM task_states

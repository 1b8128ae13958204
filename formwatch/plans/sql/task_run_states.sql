-- Task attempt states.
SELECT * FROM task_states

-- The stream ends in the same table as the batch job.
-- include: power_history

WITH
@include deliveries
SELECT delivery, first_seen, last_required, missing,
       missing > 0 OR coalesce(epoch_us(last_required - first_seen) > 600 * 1000000, false) AS timed_out
FROM status

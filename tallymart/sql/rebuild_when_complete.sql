WITH
@include deliveries
SELECT delivery, last_required AS completed_at FROM status WHERE missing = 0

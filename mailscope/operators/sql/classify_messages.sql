-- include: store_views
SELECT path, id, sender, raw_direct AS is_direct, slots AS recipient_slots FROM cls

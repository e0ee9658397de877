SELECT group_id, message, created_at, day FROM outbound_messages

"""Traffic reports on the raw topic: senders, message volume and payload schemas."""

"""DataFrame operators of the send-time library."""

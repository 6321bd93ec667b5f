"""DataFrame -> DataFrame operators over usage events, metrics and daily statistics."""

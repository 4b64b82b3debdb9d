"""Writers: catalog tables replaced whole, by partition, or appended to."""

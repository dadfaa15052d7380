"""Streaming jobs that update tables incrementally as files arrive. Each resumes from its checkpoint on restart."""

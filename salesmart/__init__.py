"""salesmart: retail invoice lines to a versioned star schema and sales marts, on Spark.

``salesmart.jobs`` holds ready-to-run jobs of (session, input folder); ``salesmart.plans`` the
DataFrame-to-DataFrame builders they are made of; ``salesmart.operators`` the distributed
operators those use; ``salesmart.sources`` readers, the versioned warehouse and sinks;
``salesmart.streaming`` the Structured Streaming jobs.
"""

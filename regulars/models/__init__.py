"""Train, tune and inspect adoption models with MLlib. Every fit runs as a distributed job."""

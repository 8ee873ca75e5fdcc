from playa.cli import main

main()
